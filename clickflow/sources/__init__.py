"""Reading the shop tables, landed text files and checked table writes."""
