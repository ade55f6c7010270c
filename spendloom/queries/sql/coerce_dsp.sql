SELECT * EXCLUDE (feed, placement_id, placement, reach, cells) FROM {typed_lines} WHERE feed = 'dsp'
