$extended_fact
