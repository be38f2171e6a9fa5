"""End-to-end jobs: from landed input to a published table."""
