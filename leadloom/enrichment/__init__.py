"""Organization attributes and the joins that link them to contacts and company pages."""
