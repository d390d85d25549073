"""Streaming jobs over landing folders: files arrive one by one and the
stored tables are kept current after every micro-batch."""
