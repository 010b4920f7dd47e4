SELECT * FROM usable_events WHERE op = 'add'
