-- Lines with fewer than 21 fields, with their field count.
SELECT file_name, line_no, len(string_split(line, ','))::INTEGER AS field_count, line
FROM visit_log
WHERE len(string_split(line, ',')) < 21
