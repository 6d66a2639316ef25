-- Per payment method and month of processing (UTC): declined attempts, those
-- judged legitimate, and their share.
SELECT forma_pagamento,
       mes,
       count(*) AS recusados,
       count(*) FILTER (WHERE legitimo) AS recusados_legitimos,
       CAST(count(*) FILTER (WHERE legitimo) AS DOUBLE) / count(*) AS parcela
FROM (
  SELECT forma_pagamento,
         CAST(date_trunc('month', timezone('UTC', data_processamento)) AS DATE) AS mes,
         avaliacao_fraude.fraude = false AS legitimo
  FROM pagamentos
  WHERE status = false
) AS declined
GROUP BY forma_pagamento, mes
ORDER BY forma_pagamento NULLS FIRST, mes NULLS FIRST
