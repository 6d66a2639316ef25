-- Orders of 2025 with a payment declined although legitimate, and the first later approval.
WITH refused AS (
  SELECT id_pedido, count(*) AS recusas, min(data_processamento) AS primeira_recusa
  FROM pagamentos
  WHERE status = false AND avaliacao_fraude.fraude = false
    AND id_pedido IN (SELECT id_pedido FROM pedidos
                      WHERE data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
                        AND data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00')
  GROUP BY id_pedido)
SELECT r.*, min(p.data_processamento) AS aprovado_em, count(p.data_processamento) > 0 AS recuperado
FROM refused r LEFT JOIN pagamentos p
  ON p.id_pedido = r.id_pedido AND p.status AND p.data_processamento > r.primeira_recusa
GROUP BY ALL
