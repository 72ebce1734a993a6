"""Stage plans: each stage reads what the previous one wrote."""
