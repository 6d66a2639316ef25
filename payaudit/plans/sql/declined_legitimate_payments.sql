-- Payments declined although the fraud assessment judged them legitimate.
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude
FROM pagamentos
WHERE status = false AND avaliacao_fraude.fraude = false
