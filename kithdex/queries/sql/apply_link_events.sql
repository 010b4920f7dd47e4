SELECT * FROM updated_links
