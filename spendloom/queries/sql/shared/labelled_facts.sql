-- The stored raw rows with the labels that today's rules give them.
SELECT * FROM {raw_facts} JOIN {labels_under(classifications)} USING (name)
