SELECT line_id, file_name, unnest(string_split(line, ' ')) AS word
FROM text_lines
