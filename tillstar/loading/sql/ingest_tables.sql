SELECT * FROM table_sizes
