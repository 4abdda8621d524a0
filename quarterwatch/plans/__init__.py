"""The five pipeline layers, from landed files to dashboard tables, and the refresh job that writes them."""
