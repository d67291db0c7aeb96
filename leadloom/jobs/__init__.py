"""Jobs that modify stored data or call the CRM. Each is safe to rerun after an interruption."""
