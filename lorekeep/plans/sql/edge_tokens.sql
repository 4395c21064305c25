-- Edge list lines split into tokens: trimmed, split on runs of white space.
SELECT file, line_no,
       regexp_split_to_array(regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[ \t\r\n\f\v]+') AS t
FROM edge_lines
