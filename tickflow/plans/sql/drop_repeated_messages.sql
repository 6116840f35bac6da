SELECT DISTINCT * FROM tick_messages
