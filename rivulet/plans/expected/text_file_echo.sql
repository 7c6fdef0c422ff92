-- every line unchanged
SELECT line_no, value FROM text_lines
