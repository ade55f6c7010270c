WITH facts AS {labelled_facts} SELECT * FROM {report_of(facts)}
