-- The registry's header for each column in each layout.
SELECT *
FROM (
    VALUES
        ('region_ar', 'المنطقة', 'المنطقة'),
        ('city_raw', 'المدينة', 'المدينة'),
        ('city_district', 'المدينة / الحي', NULL),
        ('district', NULL, 'الحي'),
        ('plat', NULL, 'المخطط'),
        ('parcel', NULL, 'رقم القطعة'),
        ('transaction_ref', 'الرقم المرجعي للصفقة', 'رقم مرجعي'),
        ('date_gregorian', 'تاريخ الصفقة ميلادي', 'التاريخ'),
        ('date_hijri', 'تاريخ الصفقة هجري', NULL),
        ('property_classification', 'تصنيف العقار', 'تصنيف العقار'),
        ('property_type', 'نوع العقار', 'نوع العقار'),
        ('property_count', 'عدد العقارات', 'عدد العقارات'),
        ('price', 'السعر', 'السعر بالريال السعودي'),
        ('area', 'المساحة', 'المساحة'),
        ('price_per_m2_original', NULL, 'سعر المتر المربع')
) AS listed (column_name, standard, alternate)
UNPIVOT (header FOR layout IN (standard, alternate))
