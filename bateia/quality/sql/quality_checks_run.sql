SELECT check_name, count(table_name) AS findings, count(DISTINCT record_id) AS records, NULL::VARCHAR AS verdict
FROM (VALUES
    ('SUB CATEGORIA AUSENTE'),
    ('STATUS PRODUTO AUSENTE'),
    ('CUSTOMER_ID ÓRFÃO (SEM VÍNCULO)'),
    ('VENDEDOR NÃO ENCONTRADO NA DIMENSÃO')
) AS checks (check_name)
LEFT JOIN dq_detailed_gaps ON issue_description = check_name
GROUP BY check_name
UNION ALL
SELECT processo, diferenca, NULL, parecer_tecnico FROM dq_volume_reconciliation
