SELECT * FROM warehouse_deeds WHERE year_quarter BETWEEN 202204 AND 202303
