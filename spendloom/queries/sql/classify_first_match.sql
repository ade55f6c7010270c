SELECT feed, id, brand, sub_brand, dsp, brand_rule, sub_brand_rule, dsp_rule FROM {labelled_facts}
