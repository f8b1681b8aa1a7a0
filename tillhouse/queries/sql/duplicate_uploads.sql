SELECT workbook_id, file_name, modified_at, first(workbook_id) OVER same AS original_id,
       first(file_name) OVER same AS original_name
FROM workbooks
WHERE octet_length(content) > 0
WINDOW same AS (PARTITION BY content ORDER BY modified_at, workbook_id)
QUALIFY workbook_id <> original_id
