SELECT * EXCLUDE (n_versions) FROM {{current_demand}}
