(c_customer_sk, c_current_addr_sk, c_salutation, c_preferred_cust_flag, c_birth_year,
 c_birth_country, c_mktsegment, c_acctbal, c_opt_in, c_comment, c_email_domain)
