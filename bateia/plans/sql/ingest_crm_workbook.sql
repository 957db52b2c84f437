SELECT sheet_row, coalesce(COLUMNS(* EXCLUDE (sheet_row))::VARCHAR, ''), 'landing/crm_workbook.xlsx' AS source_file
FROM crm_workbook
