"""Loading tables and files, validating text lines, generating data, writing text."""
