(t.c_customer_sk <> s.c_customer_sk OR t.c_current_addr_sk <> s.c_current_addr_sk
 OR t.c_salutation <> s.c_salutation OR t.c_preferred_cust_flag <> s.c_preferred_cust_flag
 OR t.c_birth_year <> s.c_birth_year OR t.c_birth_country <> s.c_birth_country
 OR t.c_mktsegment <> s.c_mktsegment OR t.c_acctbal <> s.c_acctbal OR t.c_opt_in <> s.c_opt_in
 OR t.c_comment <> s.c_comment OR t.c_email_domain <> s.c_email_domain)
