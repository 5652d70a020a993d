SELECT date, line, CAST(line AS JSON) AS j
FROM event_lines
WHERE CASE WHEN json_valid(line) THEN json_type(CAST(line AS JSON)) = 'OBJECT' ELSE false END
