WITH feeds (dataset, key_name, bigints, ints, amounts, texts) AS (
    VALUES
        ('sales', 'salesHistoryKey', ['salesHistoryKey', 'propertyKey'], [], ['saleAmt'],
            ['realEstatePropertyCode', 'salesTypeCode', 'salesTypeDsc', 'saleDate']),
        ('dwellings_interior', 'improvementInteriorKey', ['improvementInteriorKey', 'floorKey'],
            ['baseAreaSquareFeetQty', 'bedroomCnt', 'finishedAreaSquareFeetQty', 'twoFixtureBathroomCnt',
                'threeFixtureBathroomCnt', 'fourFixtureBathroomCnt', 'fiveFixtureBathroomCnt'],
            [], ['realEstatePropertyCode', 'floorNbr']),
        ('property_class', 'propertyClassTypeKey', ['propertyClassTypeKey'], [], [],
            ['propertyClassTypeCode', 'propertyClassTypeDsc']),
        ('property', 'propertyKey', ['propertyKey'], ['lotSizeQty'], [],
            ['realEstatePropertyCode', 'propertyClassTypeCode', 'propertyClassTypeDsc', 'legalDsc',
                'propertyStreetNbrNameText', 'propertyUnitNbr', 'propertyCityName', 'propertyZipCode'])
),
typed AS (
    SELECT dataset, process_date, len(bigints || ints || amounts || texts) AS width,
        try_cast(if(json_type(record, key_name) LIKE '%BIGINT', record ->> key_name, NULL) AS BIGINT) AS key,
        [try_cast(record ->> name AS BIGINT) FOR name IN bigints IF json_type(record, name) LIKE '%BIGINT']
            || [try_cast(record ->> name AS INT) FOR name IN ints IF json_type(record, name) LIKE '%BIGINT'] AS whole,
        [try_cast(record ->> name AS DECIMAL(18, 2)) FOR name IN amounts IF json_type(record, name) != 'VARCHAR']
            AS money,
        [length(record ->> name) FOR name IN texts IF json_type(record, name) = 'VARCHAR'] AS lengths
    FROM chunks JOIN feeds USING (dataset) JOIN body_records USING (body)
    WHERE zone = 'Landing_Zone'
)
SELECT dataset, process_date, count(*) AS record_count, count(DISTINCT key) AS key_count,
    sum(width - list_count(whole) - list_count(money) - len(lengths))::BIGINT AS null_values,
    coalesce(sum(list_sum(lengths)), 0)::BIGINT AS text_chars
FROM typed
GROUP BY ALL
