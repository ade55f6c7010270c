WITH facts AS {classified_facts} SELECT * FROM {report_of(facts)}
