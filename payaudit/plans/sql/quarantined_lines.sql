-- Every malformed line of the delivered files with its first malformed column.
WITH csv_fields AS (
  SELECT arquivo, linha, texto, regexp_extract_all(texto || ';', '("[^"]*"|[^;"]*);', 1) AS f
  FROM pedido_lines WHERE linha > 1
), csv_verdicts AS (
  SELECT arquivo, linha, texto, len(f) <> 7 OR trim(texto) = '' AS broken,
         CASE
           WHEN f[3] <> '' AND NOT regexp_matches(f[3], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN 'valor_unitario'
           WHEN f[4] <> '' AND NOT regexp_matches(f[4], '^[+-]?[0-9]{1,18}$') THEN 'quantidade'
           WHEN f[5] <> '' AND NOT regexp_matches(f[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$') THEN 'data_criacao'
           WHEN f[7] <> '' AND NOT regexp_matches(f[7], '^[+-]?[0-9]{1,18}$') THEN 'id_cliente'
         END AS coluna
  FROM csv_fields
), json_lines AS (
  SELECT arquivo, linha, texto, coalesce(json_valid(texto), false) AS valid,
         CASE WHEN json_valid(texto) THEN texto ELSE '{}' END AS j
  FROM pagamento_lines
), json_verdicts AS (
  SELECT arquivo, linha, texto, NOT valid OR json_type(j) <> 'OBJECT' AS broken,
         CASE
           WHEN coalesce(json_type(j, '$.valor_pagamento'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'valor_pagamento'
           WHEN coalesce(json_type(j, '$.status'), 'NULL') NOT IN ('BOOLEAN', 'NULL') THEN 'status'
           WHEN coalesce(json_type(j, '$.data_processamento'), 'NULL') <> 'NULL'
                AND NOT regexp_matches(j ->> '$.data_processamento', '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$') THEN 'data_processamento'
           WHEN coalesce(json_type(j, '$.avaliacao_fraude'), 'NULL') NOT IN ('OBJECT', 'NULL')
                OR coalesce(json_type(j, '$.avaliacao_fraude.fraude'), 'NULL') NOT IN ('BOOLEAN', 'NULL')
                OR coalesce(json_type(j, '$.avaliacao_fraude.score'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'avaliacao_fraude'
         END AS coluna
  FROM json_lines
), verdicts AS (
  SELECT * FROM csv_verdicts UNION ALL SELECT * FROM json_verdicts
)
SELECT arquivo, linha, texto, CASE WHEN NOT broken THEN coluna END AS coluna
FROM verdicts WHERE broken OR coluna IS NOT NULL
