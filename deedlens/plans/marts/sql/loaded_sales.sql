-- The sales that the models are built from.
SELECT * FROM warehouse_deeds
