WITH records AS (
    SELECT dataset, process_date, record FROM chunks JOIN body_records USING (body) WHERE zone = 'Landing_Zone'
),
kinds AS (
    SELECT dataset, process_date, field_name,
        json_type(json_extract(record, '$.*')[-list_position(list_reverse(json_keys(record)), field_name)]) AS kind
    FROM records JOIN (SELECT DISTINCT dataset, unnest(json_keys(record)) AS field_name FROM records) USING (dataset)
),
counts AS (
    SELECT dataset, process_date, field_name, count(*) - count(kind) AS absent_count,
        count(*) FILTER (kind = 'NULL') AS null_count,
        count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
        count(*) FILTER (kind = 'VARCHAR') AS text_count,
        count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_count
    FROM kinds
    GROUP BY ALL
)
SELECT * EXCLUDE (shape),
    coalesce(shape != lag(shape) OVER (PARTITION BY dataset, field_name ORDER BY process_date), false) AS drifted
FROM (SELECT *, [n > 0 FOR n IN [absent_count, null_count, number_count, text_count, other_count]] AS shape FROM counts)
