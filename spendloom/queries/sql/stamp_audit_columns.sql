WITH lines AS (SELECT * FROM {sound_lines} WHERE feed = 'dsp')
SELECT date, campaign_id, campaign, created_at, updated_at FROM {dsp_raw_after_loading(lines)}
