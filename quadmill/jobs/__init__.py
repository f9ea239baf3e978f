"""End-to-end jobs that load RDF files into a quad store or a search index."""
