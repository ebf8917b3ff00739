WITH k AS (SELECT loja, plu, count(*) AS n FROM price_catalog GROUP BY ALL)
SELECT 'duplicate_key' AS check_name, COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS offending_rows FROM k
UNION ALL SELECT 'zero_key', count(*) FILTER (WHERE loja = 0 AND plu = 0) FROM price_catalog
UNION ALL SELECT 'null_field', count(*) FILTER (WHERE rtimestamp IS NULL OR loja IS NULL OR rv IS NULL OR plu IS NULL OR fabricante IS NULL OR produto IS NULL OR politica_preco IS NULL OR data_fora_linha IS NULL OR preco_venda_1_atu IS NULL OR data_validade_preco_venda_1_atu IS NULL OR preco_venda_2_ant_1 IS NULL OR dt_validade_preco_venda_2_ant_1 IS NULL OR preco_venda_3_ant_2 IS NULL OR dt_validade_preco_venda_3_ant_2 IS NULL OR preco_sugestao_1_atu IS NULL OR dt_validade_preco_sugestao_1_atu IS NULL OR preco_sugestao_2_ant_1 IS NULL OR dt_validade_preco_sugestao_2_ant_1 IS NULL OR preco_sugestao_3_ant_2 IS NULL OR dt_validade_preco_sugestao_3_ant_2 IS NULL OR fator_calculo IS NULL OR plu_original IS NULL OR peso_variavel IS NULL OR filler IS NULL OR indicador_exclusao IS NULL) FROM price_catalog
UNION ALL SELECT 'zero_price', count(*) FILTER (WHERE COALESCE(preco_venda_1_atu, 0) = 0) FROM price_catalog
