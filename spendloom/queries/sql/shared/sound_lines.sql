-- The typed lines of the sound files.
SELECT *
FROM {valid_lines}
SEMI JOIN (SELECT * FROM {validate_feed_files} WHERE is_sound) USING (feed, file_name)
