SELECT '$table' AS table_name, column_name, content
FROM current_$table UNPIVOT (content FOR column_name IN ($text_columns))
