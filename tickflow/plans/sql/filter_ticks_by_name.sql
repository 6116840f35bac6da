SELECT * FROM tick_files WHERE name = 'Apple'
