WITH lines AS (
    SELECT * FROM {sound_lines} SEMI JOIN {discover_providers} ON contains(file_name, provider) WHERE feed = 'dsp'
)
SELECT * FROM {dsp_raw_after_loading(lines)}
