"""The XML pipeline: from landed feed pages to current orders, day and week blocks, archives and reports."""
