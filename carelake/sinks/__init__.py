"""Writers: stored tables, published single-file documents and workbooks."""
