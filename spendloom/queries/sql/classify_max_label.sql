SELECT feed, id, greatest_brand AS brand, greatest_sub_brand AS sub_brand, greatest_dsp AS dsp FROM {labelled_facts}
