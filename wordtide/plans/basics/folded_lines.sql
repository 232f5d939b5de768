SELECT line_id, folded AS line FROM all_rows
