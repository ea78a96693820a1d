"""Document-to-warehouse sync: flattening rules, loads, change history and audits."""
