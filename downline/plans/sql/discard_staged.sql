SELECT * FROM family WHERE state IS NULL OR state <> 0
