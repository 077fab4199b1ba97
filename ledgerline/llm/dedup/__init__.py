"""Detection of exact duplicate documents, near-duplicate documents and near-duplicate lines."""
