WITH silver AS ${main_file_silver}
SELECT * FROM ${published_gold}
