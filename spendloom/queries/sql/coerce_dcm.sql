SELECT * EXCLUDE (feed, cost, cells) FROM {typed_lines} WHERE feed = 'dcm'
