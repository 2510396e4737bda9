SELECT table_name, duplicate_key_count FROM ${dataset_gate_report}
