"""Extract contacts, companies and posts from reactions, and deliver contacts to the CRM as leads."""
