-- gateway_amounts: stated directly in SQL for its example parameters.
WITH replies AS (
  SELECT order_id, body FROM gateway_responses
  WHERE http_status BETWEEN 200 AND 299 AND order_id IS NOT NULL AND body IS NOT NULL
    AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
),
raw AS (
  SELECT order_id, pos, json_extract(body, '$[' || pos || ']') AS a
  FROM (SELECT order_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM replies) r
),
usable AS (SELECT order_id FROM raw GROUP BY order_id HAVING bool_and(json_type(a) = 'OBJECT')),
attempts AS (
  SELECT raw.order_id, pos,
         json_extract_string(a, '$.cf_payment_id') AS cf,
         json_extract_string(a, '$.payment_gateway_details.gateway_payment_id') AS nested,
         json_extract_string(a, '$.payment_status') AS st,
         json_type(a, '$.payment_amount') AS kind,
         json_extract_string(a, '$.payment_amount') AS txt
  FROM raw JOIN usable ON usable.order_id = raw.order_id
),
pay AS (SELECT DISTINCT id, gateway_order_id, gateway_payment_id FROM payment ),
pick AS (
  SELECT p.id AS payment_id, t.kind, t.txt
  FROM pay p JOIN attempts t ON t.order_id = p.gateway_order_id
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY
    CASE WHEN p.gateway_payment_id IS NOT NULL AND p.gateway_payment_id <> ''
              AND (t.cf = p.gateway_payment_id OR t.nested = p.gateway_payment_id) THEN 0
         WHEN t.st = 'SUCCESS' THEN 1 ELSE 2 END, t.pos) = 1
),
ga AS (
  SELECT pay.id AS payment_id,
    CAST(CASE WHEN pick.kind = 'NULL' THEN 0
         WHEN pick.kind = 'VARCHAR' AND regexp_replace(pick.txt, '^\s+|\s+$', '', 'g') = '' THEN 0
         WHEN pick.kind = 'VARCHAR' AND regexp_full_match(regexp_replace(pick.txt, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN coalesce(TRY_CAST(regexp_replace(pick.txt, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)),
                            CAST(TRY_CAST(regexp_replace(pick.txt, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(38,2)))
         WHEN pick.kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN coalesce(TRY_CAST(pick.txt AS DECIMAL(38,2)), CAST(TRY_CAST(pick.txt AS DOUBLE) AS DECIMAL(38,2)))
         END AS DECIMAL(38,2)) AS gateway_payment_amount
  FROM pay LEFT JOIN pick ON pick.payment_id = pay.id
)
SELECT payment_id, gateway_payment_amount FROM ga
