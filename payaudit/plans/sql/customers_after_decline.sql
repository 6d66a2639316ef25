-- Per customer: orders with a legitimate payment declined, the first one's date, and orders placed after it.
WITH placed AS (
  SELECT id_cliente, id_pedido, min(data_criacao) AS data,
         id_pedido IN (SELECT id_pedido FROM pagamentos
                       WHERE status = false AND avaliacao_fraude.fraude = false AND id_pedido IS NOT NULL) AS refused
  FROM pedidos WHERE id_cliente IS NOT NULL AND id_pedido IS NOT NULL GROUP BY ALL),
first AS (
  SELECT id_cliente, count(*) AS pedidos_recusados, min(data) AS primeiro_recusado
  FROM placed WHERE refused GROUP BY id_cliente)
SELECT f.*, (SELECT count(*) FROM placed p WHERE p.id_cliente = f.id_cliente AND p.data > f.primeiro_recusado) AS pedidos_depois
FROM first f
