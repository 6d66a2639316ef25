-- The payment method tried next after a legitimate payment was declined.
WITH payments AS (
  SELECT row_number() OVER () AS number, * FROM (SELECT DISTINCT * FROM pagamentos)
  WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL
), refusals AS (
  SELECT * FROM payments WHERE NOT status AND NOT avaliacao_fraude.fraude
), next_times AS (
  SELECT r.number, min(p.data_processamento) AS next_time
  FROM refusals r JOIN payments p ON p.id_pedido = r.id_pedido AND p.data_processamento > r.data_processamento
  GROUP BY r.number
)
SELECT r.forma_pagamento AS forma_recusada, p.number IS NOT NULL AS tentou, p.forma_pagamento AS forma_seguinte,
       count(*) AS casos, count(*) FILTER (WHERE p.status) AS aprovados
FROM refusals r
LEFT JOIN next_times USING (number)
LEFT JOIN payments p ON p.id_pedido = r.id_pedido AND p.data_processamento = next_time
GROUP BY ALL
