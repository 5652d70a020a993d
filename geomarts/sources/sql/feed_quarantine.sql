SELECT date, line
FROM event_lines
WHERE NOT CASE WHEN json_valid(line) THEN json_type(CAST(line AS JSON)) = 'OBJECT' ELSE false END
