-- Payment ids that no order has, and the order ids equal to them but for A-Z case and outer spaces.
WITH known AS (
  SELECT DISTINCT id_pedido,
         translate(trim(id_pedido, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
  FROM pedidos WHERE id_pedido IS NOT NULL),
unmatched AS (
  SELECT id_pedido AS id_pagamento, count(*) AS pagamentos,
         translate(trim(id_pedido, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
  FROM pagamentos WHERE id_pedido IS NOT NULL AND id_pedido NOT IN (SELECT id_pedido FROM known) GROUP BY id_pedido)
SELECT id_pagamento, pagamentos, count(k.id_pedido) AS candidatos,
       CASE WHEN count(k.id_pedido) = 1 THEN min(k.id_pedido) END AS id_pedido
FROM unmatched u LEFT JOIN known k USING (loose) GROUP BY id_pagamento, pagamentos
