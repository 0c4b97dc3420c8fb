SELECT test_name, failures FROM ($quality_report) WHERE test_name = 'data_is_up_to_date'
