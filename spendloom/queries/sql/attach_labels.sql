SELECT feed, file_name, line_no, brand, sub_brand, dsp
FROM {valid_lines} JOIN {labels_under(classifications)} USING (name)
