SELECT pol_num, dated_margin, default_margin, chosen AS margin FROM report_upsell_margins
