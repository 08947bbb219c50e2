"""End-to-end jobs: the report revisions and the analyses built on them."""
