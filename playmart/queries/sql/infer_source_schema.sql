-- uses: lines
WITH keyed AS (SELECT dataset, object, unnest(json_keys(object)) AS field FROM objects WHERE NOT salvaged),
typed AS (
    SELECT dataset, field, json_type(object, '$."' || field || '"') AS kind,
           kind LIKE '%BIGINT' AND try_cast(object ->> ('$."' || field || '"') AS BIGINT) IS NOT NULL AS whole
    FROM keyed
)
SELECT dataset, field,
       CASE
           WHEN bool_and(whole) THEN 'bigint'
           WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
           WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
           WHEN bool_and(kind = 'ARRAY') THEN 'array'
           WHEN bool_and(kind = 'OBJECT') THEN 'struct'
           ELSE 'string'
       END AS inferred_type,
       count(*) AS filled
FROM typed WHERE kind <> 'NULL' GROUP BY dataset, field
