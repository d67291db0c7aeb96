"""CRM state derived from the raw API pages of its contact lists."""
