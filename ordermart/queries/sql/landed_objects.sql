-- The lines that are not blank. doc is null unless the line is one JSON object.
SELECT feed, line_text,
       CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END::JSON AS doc
FROM landing_lines
WHERE regexp_matches(line_text, '[^ \t]')
