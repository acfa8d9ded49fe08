SELECT p.* FROM policies p JOIN policy_facts f USING (pol_num) WHERE f.is_digital AND f.is_held
