"""Multi-stage pipelines, such as a load followed by an audit or a report."""
