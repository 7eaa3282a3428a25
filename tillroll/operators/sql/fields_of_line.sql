-- An expression: the fields of the column "line", unquoted, with null for an empty one.
list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda field: nullif(
        CASE WHEN field[1] = '"'
             THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
             ELSE field END, ''))
